WITH RECURSIVE links AS (
    SELECT unnest([one, other]) AS here, unnest([other, one]) AS there FROM alias_pairs WHERE one != '' AND other != ''
), reached(id, node) AS (
    SELECT here, here FROM links
    UNION
    SELECT id, there FROM reached JOIN links ON here = node
)
SELECT id, min(node) AS person_id, count(*) AS id_count FROM reached GROUP BY id
