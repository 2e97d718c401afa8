WITH pooled AS (
    SELECT 'adult' AS study, * FROM adult_inventory_build
    UNION ALL BY NAME
    SELECT 'youth' AS study, event AS sub_event, * FROM youth_inventory_build
)
SELECT tier, study, DATE '2022-02-04' AS snapshot_date, subject, sub_event, site, pin,
    if(tier = 'open', NULL, event_date) AS event_date,
    if(tier = 'open' AND study = 'adult' AND event_age > 90, 90, event_age) AS event_age,
    quarter_date, age_months, days_from_baseline, imaging, status_battery
FROM (SELECT *, unnest(['restricted', 'open']) AS tier FROM pooled)
