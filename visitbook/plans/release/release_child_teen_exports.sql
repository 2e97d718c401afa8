WITH tiered AS (
    SELECT * EXCLUDE (event_date, event_age, pin, teen, dataset)
    FROM youth_event_sources
    JOIN tier_policy ON dataset = source_db
), released AS (
    SELECT tier, subject, event, record_id, @shown(tier, hidden, subject, event, record_id) FROM tiered
)
SELECT COLUMNS(lambda name: NOT regexp_matches(name, '^(child_id|parent_id|p_c_)')) FROM released
