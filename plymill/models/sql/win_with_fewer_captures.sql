SELECT * FROM $captures_by_side WHERE result = CASE sign(captures_diff) WHEN -1 THEN '1-0' WHEN 1 THEN '0-1' END
