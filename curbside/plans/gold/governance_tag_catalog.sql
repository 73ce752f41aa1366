SELECT * FROM (VALUES
    ('fleet_revenue_daily', 'SALES', 'PRESENTATION', 'MARKETING', 'INTERNAL', 4,
        (SELECT count(*) FROM (${fleet_revenue_daily}))),
    ('fleet_nps_daily', 'NPS', 'PRESENTATION', 'MARKETING', 'PII', 4,
        (SELECT count(*) FROM (${fleet_nps_daily}))),
    ('ops_exceptions', 'OPS_TELEMETRY', 'PRESENTATION', 'OPS', 'INTERNAL', 11,
        (SELECT count(*) FROM (${ops_exceptions}))),
    ('top_trucks', NULL, NULL, NULL, NULL, 8,
        (SELECT count(*) FROM (${top_trucks}))),
    ('customer_safe', 'PLATFORM', 'GOVERNED', 'DATA_PLATFORM', 'FREE_TEXT', 3,
        (SELECT count(*) FROM (${customer_safe}))),
    ('review_safe', 'PLATFORM', 'GOVERNED', 'DATA_PLATFORM', 'FREE_TEXT', 6,
        (SELECT count(*) FROM (${review_safe})))
) AS listed(view_name, domain, layer, owner_team, sensitivity, columns_cnt, rows_cnt)
