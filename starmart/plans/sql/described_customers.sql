-- Customer documents (located by src_ord) and distinct updates (by update_id), with their derived attributes.
WITH written AS (
    SELECT * FROM customer_docs
    UNION ALL BY NAME
    SELECT DISTINCT * FROM customer_updates
),
filtered AS (
    SELECT *, [e FOR e IN tier_and_details IF e.active] AS active FROM written
)
SELECT src_ord, update_id, changed_at, accounts, name AS name_customer, username,
       nullif(username, '') || '_' || nullif(name, '') AS customer_natural_key,
       instant::DATE AS birthdate,
       coalesce(len(active), 0)::INTEGER AS active_entries,
       active[-1].tier AS tier,
       nullif(list_sort(list_distinct(flatten([coalesce(e.benefits, []) FOR e IN active]))), []) AS benefit_list,
       to_json(benefit_list)::VARCHAR AS benefits
FROM filtered LEFT JOIN parsed_dates ON date_text = birthdate_json
