-- The rows of `measured` with their verdict.
SELECT check_name, actual::DOUBLE AS actual, operator, expected::DOUBLE AS expected,
       expected IS NULL OR coalesce(CASE operator WHEN 'gt' THEN actual > expected
                                                  WHEN 'gte' THEN actual >= expected
                                                  WHEN 'lt' THEN actual < expected
                                                  WHEN 'lte' THEN actual <= expected
                                                  WHEN 'eq' THEN actual = expected
                                    END, false) AS passed
FROM measured
