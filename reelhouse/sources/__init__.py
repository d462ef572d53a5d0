"""Sources: the daily REST feed (batch and stream) and parallel JDBC scans."""
