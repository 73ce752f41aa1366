SELECT DISTINCT * FROM telemetry_message
WHERE regexp_matches(payload, '2025-06-(2[0-9]|30)T18:|"MAINT_COST"')
