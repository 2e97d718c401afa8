WITH cells AS (
    SELECT *, unnest(['battery', 'battery_parent', 'cognitive', 'task', 'q']) AS instrument FROM youth_event_sources
), started AS (
    SELECT subject, event, instrument, teen, event_age, patches,
        coalesce(if(instrument = 'battery_parent', parent_found, row_count > 0), false) AS found,
        misscat___9 = '1' AND CASE instrument WHEN 'q' THEN misscog___1 WHEN 'cognitive' THEN misscog___2
            WHEN 'task' THEN misscog___3 END = '1' AS declared
    FROM cells
    LEFT JOIN presence_index USING (instrument, subject, event)
    LEFT JOIN status_corrections USING (instrument, subject, event)
    LEFT JOIN parent_child_battery_gap USING (subject, event)
), aged AS (
    SELECT *,
        CASE WHEN NOT teen AND instrument = 'task' AND event != 'V1' THEN 'NE'
            WHEN found THEN 'YES'
            WHEN NOT teen AND instrument = 'cognitive' AND event_age < 8 THEN 'NE AGE'
            WHEN NOT teen AND instrument = 'task' AND event_age > 8 THEN 'NE AGE' ELSE 'NO' END AS s2
    FROM started
), excused AS (
    SELECT *, CASE WHEN declared AND s2 = 'NO' THEN 'NE PM' WHEN declared AND s2 = 'YES' THEN 'YES BUT'
        ELSE s2 END AS s3
    FROM aged
)
SELECT subject, event, instrument,
    CASE WHEN event NOT IN ('V1', 'V2', 'V3') THEN 'NE'
        WHEN teen AND instrument IN ('task', 'battery_parent') THEN 'NE AGE'
        ELSE list_reduce(
            list_prepend([NULL, s3], patches), lambda so_far, patch: if(patch[1] != so_far[2], so_far, patch)
        )[2] END AS status
FROM excused
