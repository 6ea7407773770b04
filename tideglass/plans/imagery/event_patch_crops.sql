SELECT id, side, r - first_r AS crop_row, list(level ORDER BY c) AS levels
FROM {{event_window_levels}}
GROUP BY ALL
