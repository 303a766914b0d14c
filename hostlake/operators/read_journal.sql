-- Landed journal lines, unchanged.
SELECT file_path, line_no, host, landed_at, line FROM journal_lines
