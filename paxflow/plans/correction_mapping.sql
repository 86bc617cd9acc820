SELECT old_code, final_code, rules_fired FROM mapping
