SELECT * FROM (
  SELECT *, list_sort(list_distinct(list_filter([
    CASE WHEN (CASE WHEN (CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(year) AS DOUBLE) END) = floor((CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(year) AS DOUBLE) END)) AND (CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(year) AS DOUBLE) END) < 2147483648.0 AND (CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(year) AS DOUBLE) END) >= -2147483648.0 THEN CAST((CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(year) AS DOUBLE) END) AS INTEGER) END) IS NULL OR (CASE WHEN (CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(year) AS DOUBLE) END) = floor((CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(year) AS DOUBLE) END)) AND (CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(year) AS DOUBLE) END) < 2147483648.0 AND (CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(year) AS DOUBLE) END) >= -2147483648.0 THEN CAST((CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(year) AS DOUBLE) END) AS INTEGER) END) NOT BETWEEN 1990 AND 2024 THEN 'bad_year' END,
    CASE WHEN (CASE WHEN (CASE WHEN regexp_full_match(trim(month), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(month) AS DOUBLE) END) = floor((CASE WHEN regexp_full_match(trim(month), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(month) AS DOUBLE) END)) AND (CASE WHEN regexp_full_match(trim(month), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(month) AS DOUBLE) END) < 2147483648.0 AND (CASE WHEN regexp_full_match(trim(month), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(month) AS DOUBLE) END) >= -2147483648.0 THEN CAST((CASE WHEN regexp_full_match(trim(month), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(month) AS DOUBLE) END) AS INTEGER) END) IS NULL OR (CASE WHEN (CASE WHEN regexp_full_match(trim(month), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(month) AS DOUBLE) END) = floor((CASE WHEN regexp_full_match(trim(month), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(month) AS DOUBLE) END)) AND (CASE WHEN regexp_full_match(trim(month), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(month) AS DOUBLE) END) < 2147483648.0 AND (CASE WHEN regexp_full_match(trim(month), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(month) AS DOUBLE) END) >= -2147483648.0 THEN CAST((CASE WHEN regexp_full_match(trim(month), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(month) AS DOUBLE) END) AS INTEGER) END) NOT BETWEEN 1 AND 12 THEN 'bad_month' END,
    CASE WHEN (CASE WHEN (CASE WHEN regexp_full_match(trim(scheduled), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(scheduled) AS DOUBLE) END) = floor((CASE WHEN regexp_full_match(trim(scheduled), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(scheduled) AS DOUBLE) END)) AND (CASE WHEN regexp_full_match(trim(scheduled), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(scheduled) AS DOUBLE) END) < 9223372036854775808.0 AND (CASE WHEN regexp_full_match(trim(scheduled), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(scheduled) AS DOUBLE) END) >= -9223372036854775808.0 THEN CAST((CASE WHEN regexp_full_match(trim(scheduled), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(scheduled) AS DOUBLE) END) AS BIGINT) END) IS NULL OR (CASE WHEN (CASE WHEN regexp_full_match(trim(scheduled), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(scheduled) AS DOUBLE) END) = floor((CASE WHEN regexp_full_match(trim(scheduled), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(scheduled) AS DOUBLE) END)) AND (CASE WHEN regexp_full_match(trim(scheduled), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(scheduled) AS DOUBLE) END) < 9223372036854775808.0 AND (CASE WHEN regexp_full_match(trim(scheduled), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(scheduled) AS DOUBLE) END) >= -9223372036854775808.0 THEN CAST((CASE WHEN regexp_full_match(trim(scheduled), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(scheduled) AS DOUBLE) END) AS BIGINT) END) < 0 OR (CASE WHEN (CASE WHEN regexp_full_match(trim(charter), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(charter) AS DOUBLE) END) = floor((CASE WHEN regexp_full_match(trim(charter), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(charter) AS DOUBLE) END)) AND (CASE WHEN regexp_full_match(trim(charter), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(charter) AS DOUBLE) END) < 9223372036854775808.0 AND (CASE WHEN regexp_full_match(trim(charter), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(charter) AS DOUBLE) END) >= -9223372036854775808.0 THEN CAST((CASE WHEN regexp_full_match(trim(charter), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(charter) AS DOUBLE) END) AS BIGINT) END) IS NULL OR (CASE WHEN (CASE WHEN regexp_full_match(trim(charter), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(charter) AS DOUBLE) END) = floor((CASE WHEN regexp_full_match(trim(charter), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(charter) AS DOUBLE) END)) AND (CASE WHEN regexp_full_match(trim(charter), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(charter) AS DOUBLE) END) < 9223372036854775808.0 AND (CASE WHEN regexp_full_match(trim(charter), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(charter) AS DOUBLE) END) >= -9223372036854775808.0 THEN CAST((CASE WHEN regexp_full_match(trim(charter), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(charter) AS DOUBLE) END) AS BIGINT) END) < 0
              OR (CASE WHEN (CASE WHEN regexp_full_match(trim(total), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total) AS DOUBLE) END) = floor((CASE WHEN regexp_full_match(trim(total), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total) AS DOUBLE) END)) AND (CASE WHEN regexp_full_match(trim(total), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total) AS DOUBLE) END) < 9223372036854775808.0 AND (CASE WHEN regexp_full_match(trim(total), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total) AS DOUBLE) END) >= -9223372036854775808.0 THEN CAST((CASE WHEN regexp_full_match(trim(total), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total) AS DOUBLE) END) AS BIGINT) END) IS NULL OR (CASE WHEN (CASE WHEN regexp_full_match(trim(total), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total) AS DOUBLE) END) = floor((CASE WHEN regexp_full_match(trim(total), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total) AS DOUBLE) END)) AND (CASE WHEN regexp_full_match(trim(total), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total) AS DOUBLE) END) < 9223372036854775808.0 AND (CASE WHEN regexp_full_match(trim(total), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total) AS DOUBLE) END) >= -9223372036854775808.0 THEN CAST((CASE WHEN regexp_full_match(trim(total), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total) AS DOUBLE) END) AS BIGINT) END) < 0 THEN 'bad_count' END,
    CASE WHEN NOT coalesce(regexp_full_match(usg_apt, '[A-Z0-9]{3}'), false)
              OR NOT coalesce(regexp_full_match(fg_apt, '[A-Z0-9]{3}'), false) THEN 'bad_code' END,
    CASE WHEN NOT coalesce(carriergroup IN ('0', '1'), false) THEN 'bad_group' END,
    CASE WHEN (CASE WHEN (CASE WHEN regexp_full_match(trim(scheduled), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(scheduled) AS DOUBLE) END) = floor((CASE WHEN regexp_full_match(trim(scheduled), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(scheduled) AS DOUBLE) END)) AND (CASE WHEN regexp_full_match(trim(scheduled), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(scheduled) AS DOUBLE) END) < 9223372036854775808.0 AND (CASE WHEN regexp_full_match(trim(scheduled), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(scheduled) AS DOUBLE) END) >= -9223372036854775808.0 THEN CAST((CASE WHEN regexp_full_match(trim(scheduled), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(scheduled) AS DOUBLE) END) AS BIGINT) END) + (CASE WHEN (CASE WHEN regexp_full_match(trim(charter), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(charter) AS DOUBLE) END) = floor((CASE WHEN regexp_full_match(trim(charter), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(charter) AS DOUBLE) END)) AND (CASE WHEN regexp_full_match(trim(charter), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(charter) AS DOUBLE) END) < 9223372036854775808.0 AND (CASE WHEN regexp_full_match(trim(charter), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(charter) AS DOUBLE) END) >= -9223372036854775808.0 THEN CAST((CASE WHEN regexp_full_match(trim(charter), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(charter) AS DOUBLE) END) AS BIGINT) END) <> (CASE WHEN (CASE WHEN regexp_full_match(trim(total), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total) AS DOUBLE) END) = floor((CASE WHEN regexp_full_match(trim(total), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total) AS DOUBLE) END)) AND (CASE WHEN regexp_full_match(trim(total), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total) AS DOUBLE) END) < 9223372036854775808.0 AND (CASE WHEN regexp_full_match(trim(total), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total) AS DOUBLE) END) >= -9223372036854775808.0 THEN CAST((CASE WHEN regexp_full_match(trim(total), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(total) AS DOUBLE) END) AS BIGINT) END) THEN 'total_mismatch' END
  ], lambda x: x IS NOT NULL))) AS reasons
  FROM route_months) q
WHERE len(reasons) > 0
