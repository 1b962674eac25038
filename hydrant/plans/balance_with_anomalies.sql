-- Each ward-day's balance next to every flag of that ward-day.
SELECT b.date, b.village_ward, b.total_pumped, b.leakage_pct, f.hour, f.anomaly_type, f.severity
FROM {{water_balance}} AS b
LEFT JOIN anomaly_flags f ON b.date = f.date AND b.village_ward = f.village_ward
