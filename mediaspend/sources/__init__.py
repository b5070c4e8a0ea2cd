"""Sources and sinks: landed tables, raw report files, CSV and workbooks."""
