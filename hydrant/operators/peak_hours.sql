-- Each ward's top-ranked demand hour, ties kept.
SELECT * FROM {{peak_demand}} AS pd WHERE demand_rank <= 1
