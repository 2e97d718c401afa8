SELECT left(replace(replace(replace(upper(patientid), 'MOOD', ''), ' ', ''), '-', '_'), 13) AS pin,
    coalesce(patienttype, '') AS informant, contains(upper(patientid), 'MOOD') AS supplement,
    record_id, patientid, dateofinterview, additionalinfo
FROM youth_interviews
WHERE @number(k_unusable) IS DISTINCT FROM 1 AND NOT @blank(patientid) AND NOT contains(upper(patientid), 'CC')
