WITH RECURSIVE pairs AS (
    SELECT 'person ' || one AS one, 'person ' || other AS other FROM alias_pairs p WHERE p.one != '' AND p.other != ''
    UNION ALL
    SELECT 'person ' || subject, 'person ' || parent_at_v1 FROM subject_roster WHERE parent_at_v1 IS NOT NULL
    UNION ALL
    SELECT 'person ' || subject, 'family ' || family FROM subject_families
), links AS (
    SELECT unnest([one, other]) AS here, unnest([other, one]) AS there FROM pairs
), reached(subject, node) AS (
    SELECT subject, 'person ' || subject FROM subject_roster
    UNION
    SELECT subject, there FROM reached JOIN links ON here = node
)
SELECT r.subject, min(m.subject) AS cluster_id, count(m.subject) AS members,
    count(*) FILTER (starts_with(node, 'family ')) AS family_ids
FROM reached r
LEFT JOIN subject_roster m ON node = 'person ' || m.subject
GROUP BY r.subject
