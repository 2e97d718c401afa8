-- Each youth event beside the youth's own export row, if that is there and no placeholder.
WITH own AS (
    SELECT source_db, record_id, event_name, event
    FROM child_and_parent_rows
    WHERE source_db = 'child' AND NOT placeholder
    UNION ALL
    SELECT source_db, record_id, event_name, event FROM teen_rows WHERE NOT placeholder
)
SELECT s.subject, s.event, s.event_date, s.event_age, s.pin, s.db_source = 'teen' AS teen, x.*
FROM (SELECT * FROM event_spine WHERE study = 'youth') s
LEFT JOIN own o
    ON o.source_db = if(s.db_source = 'teen', 'teen', 'child') AND o.record_id = s.record_id AND o.event = s.event
LEFT JOIN youth_export x ON x.source_db = o.source_db AND x.record_id = o.record_id AND x.event_name = o.event_name
