-- DuckDB measures edit distance in bytes, so each pair of names is first respelt with one byte per character.
WITH people AS (
    SELECT *, string_split(lower(trim(name_customer, ' ')), '') AS letters FROM dim_customers
),
pairs AS (
    SELECT a.customer_natural_key AS key_a, b.customer_natural_key AS key_b, birthdate,
           a.username = b.username AS same_username, a.letters AS left_name, b.letters AS right_name,
           list_distinct(a.letters || b.letters) AS alphabet
    FROM people a JOIN people b USING (birthdate)
    WHERE a.customer_natural_key < b.customer_natural_key
),
measured AS (
    SELECT key_a, key_b, birthdate,
           levenshtein(
               coalesce(array_to_string([chr(list_position(alphabet, c)) FOR c IN left_name IF c <> ''], ''), ''),
               coalesce(array_to_string([chr(list_position(alphabet, c)) FOR c IN right_name IF c <> ''], ''), '')
           )::INTEGER AS name_distance,
           same_username
    FROM pairs
)
SELECT * FROM measured WHERE name_distance <= 2
