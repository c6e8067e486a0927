SELECT *, count(*) OVER (PARTITION BY id) AS reports_count FROM live_reports
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, report_no DESC) = 1
