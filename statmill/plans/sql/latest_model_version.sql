SELECT model_name, coalesce(CAST(max(number) AS VARCHAR), 'latest') AS latest_version,
       count(number) AS n_versions
FROM numbered_versions
FULL JOIN (SELECT DISTINCT model_name FROM serving_endpoints) USING (model_name)
GROUP BY model_name
