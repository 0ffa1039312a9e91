-- Dated copies kept by pruning: per report its newest 10 dates (4 for the catalog), the copies being
-- each report on each distinct UTC date of the snapshot listing.
WITH dates AS (SELECT DISTINCT CAST(timezone('UTC', created_time) AS DATE) AS report_date FROM snapshot_files
               WHERE created_time IS NOT NULL),
copies AS (SELECT report_date, unnest([{'report': 'supplier', 'keep': 10}, {'report': 'stock', 'keep': 10},
                                      {'report': 'catalog', 'keep': 4}]) AS r FROM dates),
ranked AS (SELECT r.report AS report, report_date, r.keep AS keep,
                  row_number() OVER (PARTITION BY r.report ORDER BY report_date DESC) AS k
           FROM copies)
SELECT report, report_date FROM ranked WHERE k <= keep
