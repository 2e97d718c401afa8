WITH wrong AS (SELECT subject, list(event) AS visits FROM corrections WHERE kind = 'redact' GROUP BY subject),
tiered AS (
    SELECT DISTINCT * EXCLUDE (sub_event, event_date, registration, dataset, visits) REPLACE (list_concat(
        hidden,
        if(list_contains(visits, event), ['recall_1', 'recall_2', 'recall_3', 'recall_4', 'recall_other'], []),
        if(event = 'V1' AND list_contains(visits, 'V1'), ['counterbalance_v1'], []),
        if(event = 'V1' AND list_contains(visits, 'V2'), ['counterbalance_v2'], [])
    ) AS hidden)
    FROM adult_event_sources
    LEFT JOIN wrong USING (subject)
    JOIN tier_policy ON dataset = 'adult'
)
SELECT tier, subject, event, record_id, @shown(tier, hidden, subject, event, record_id) FROM tiered
