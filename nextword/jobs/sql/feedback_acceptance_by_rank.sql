SELECT model_version, chosen_rank, CAST(count(*) AS BIGINT) AS feedback,
       count(*) / sum(count(*)) OVER (PARTITION BY model_version) AS share
FROM suggestion_feedback GROUP BY model_version, chosen_rank
