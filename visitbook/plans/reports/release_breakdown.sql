SELECT study, event, count(*) AS visits, count(*) FILTER (release_candidate) AS candidates,
    count(*) FILTER (imaging = 'STAGED') AS imaged_candidates,
    count(*) FILTER (imaging = 'Behavioral Only') AS behavior_only, count(*) FILTER (releasable) AS releasable,
    count(*) FILTER (votes = 1) AS one_vote, count(*) FILTER (votes = 2) AS two_votes,
    count(*) FILTER (votes = 3) AS three_votes
FROM exclusion_review
GROUP BY study, event
