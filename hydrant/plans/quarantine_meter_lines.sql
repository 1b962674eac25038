-- Rejected meter lines with the first broken rule.
SELECT source_file, line_no, reason, CASE WHEN reason = 'bad_liters' THEN raw_litres END AS raw_value
FROM {{checked_meter_lines}} AS c WHERE reason IS NOT NULL
