SELECT subject, instrument, r.site, event_date, registration, covid_summary_notes
FROM adult_coverage
JOIN adult_instrument_sources USING (subject, sub_event, event, instrument)
JOIN subject_roster r USING (subject)
WHERE event = 'CR' AND status = 'NO' AND covid_remote_complete = '2' AND covid_remote_summary_complete = '2'
    AND covid_summary_rt_test = '1' AND list_contains(boxes, '1')
