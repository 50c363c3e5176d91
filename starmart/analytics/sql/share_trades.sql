-- The facts that move shares of a known symbol.
SELECT * FROM trades WHERE symbol IS NOT NULL AND transaction_code IN ('buy', 'sell')
