SELECT *
FROM named_lines
QUALIFY recency = max(recency) OVER (PARTITION BY name, fecha)
