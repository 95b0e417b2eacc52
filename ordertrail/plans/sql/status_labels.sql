FROM (VALUES
    (1, 'early', 'Early'),
    (2, 'on_time', 'On time'),
    (3, 'late_1_3_days', '1–3 days late'),
    (4, 'late_4_7_days', '4–7 days late'),
    (5, 'late_8_plus_days', '8+ days late'),
    (6, 'not_delivered', 'Not delivered')
) AS labels(place, delivery_status, delivery_outcome)
