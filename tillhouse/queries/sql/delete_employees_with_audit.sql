WITH
-- include audit_log
SELECT * FROM audit_log
