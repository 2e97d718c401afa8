WITH scores AS (SELECT split_part(pin, '_', 1) AS subject, @after(pin) AS event, inst, t_score FROM first_scores)
SELECT a.subject, a.inst, a.t_score AS t_v1, b.t_score AS t_v2, c.t_score AS t_v3, d.t_score AS t_cr,
    t_v2 - t_v1 AS change_v2, t_v3 - t_v1 AS change_v3, t_cr - t_v1 AS change_cr
FROM scores a
LEFT JOIN scores b ON b.subject = a.subject AND b.inst = a.inst AND b.event = 'V2'
LEFT JOIN scores c ON c.subject = a.subject AND c.inst = a.inst AND c.event = 'V3'
LEFT JOIN scores d ON d.subject = a.subject AND d.inst = a.inst AND d.event = 'CR'
WHERE a.event = 'V1'
