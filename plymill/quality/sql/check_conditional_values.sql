SELECT rule, bad_value, count(*) AS n_rows FROM $move_rule_breaches GROUP BY ALL
