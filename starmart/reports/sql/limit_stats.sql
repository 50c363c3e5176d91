SELECT round(avg(limit_budget)::DECIMAL(38, 9), 2)::DOUBLE AS promedio_limite,
       round(min(limit_budget)::DECIMAL(38, 9), 2)::DOUBLE AS minimo_limite,
       round(max(limit_budget)::DECIMAL(38, 9), 2)::DOUBLE AS maximo_limite,
       round(stddev_pop(limit_budget)::DECIMAL(38, 9), 2)::DOUBLE AS desviacion_estandar
FROM dim_accounts
