-- Each visit and instrument's status corrections in order, as [expected, new_value].
SELECT subject, event, instrument, list([expected, new_value] ORDER BY seq) AS patches
FROM corrections
WHERE kind = 'status' AND new_value IS NOT NULL
GROUP BY ALL
