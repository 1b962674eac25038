-- Each ward-day's balance with the waste band and score of the equal ward-day.
SELECT b.date, b.village_ward, b.total_pumped, b.total_consumed, b.non_revenue_water, b.leakage_pct,
       w.waste_category, w.waste_index_score
FROM {{water_balance}} AS b
LEFT JOIN {{waste_index}} AS w ON b.date = w.date AND b.village_ward = w.village_ward
