"""DuckDB SQL for the fairness report."""

GROUP_FAIRNESS = """
SELECT ['both', 'rider', 'bike', 'overall'][1 + grouping(member_casual, rideable_type)] AS level,
       member_casual, rideable_type, count(*) AS row_count,
       count(*) FILTER (true_label = 1 AND predicted_label = 1) AS tp,
       count(*) FILTER (true_label = 0 AND predicted_label = 1) AS fp,
       count(*) FILTER (true_label = 1 AND predicted_label = 0) AS fn,
       count(*) FILTER (true_label = 0 AND predicted_label = 0) AS tn,
       (tp + tn) / row_count AS accuracy, tp / nullif(tp + fp, 0) AS "precision",
       tp / nullif(tp + fn, 0) AS recall
FROM classifier_output
WHERE true_label IN (0, 1) AND predicted_label IN (0, 1)
GROUP BY CUBE (member_casual, rideable_type)
HAVING count(*) > 0
   AND (grouping(member_casual) = 1 OR member_casual IS NOT NULL)
   AND (grouping(rideable_type) = 1 OR rideable_type IS NOT NULL)"""
