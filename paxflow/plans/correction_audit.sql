SELECT ch.rule_no, r.column_name, ch.old_code, ch.new_code, ch.reason, count(*) AS rows
FROM (SELECT 'usg_apt' AS column_name, usg_apt AS code FROM route_months
      UNION ALL SELECT 'fg_apt', fg_apt FROM route_months) r
JOIN chains ch ON r.code = ch.start_code
GROUP BY ALL
