-- Every stored flag with its severity tier.
SELECT *, CASE WHEN severity > 0.65 THEN 'HIGH' WHEN severity > 0.55 THEN 'MEDIUM' ELSE 'LOW' END AS severity_tier
FROM anomaly_flags
