-- Each adult sub-event and instrument beside the export row, with the instrument's boxes of the remote summary.
SELECT *,
    CASE instrument
        WHEN 'cognitive' THEN [covid_summary_rt_pt___3, covid_summary_rt_pt___4]
        WHEN 'q' THEN [covid_summary_rt_pt___5]
        WHEN 'battery'
            THEN [covid_summary_rt_pt___6, covid_summary_rt_pt___7, covid_summary_rt_pt___8, covid_summary_rt_pt___9]
    END AS boxes
FROM (SELECT *, unnest(['battery', 'cognitive', 'q', 'interview']) AS instrument FROM adult_event_sources)
