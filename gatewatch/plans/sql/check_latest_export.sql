-- The verdict on the newest export named test_*.csv.
-- uses: check_all_exports
SELECT * FROM check_all_exports WHERE export_name GLOB 'test_*.csv'
UNION ALL
SELECT NULL, NULL, 0, 0, 0, 0, 0, 'no_export', 'FAIL'
ORDER BY modified_at DESC NULLS LAST, export_name DESC
LIMIT 1
