-- Landed ad-server rows of report 4294967303, all files.
SELECT * FROM adserver_daily WHERE report_id = 4294967303
