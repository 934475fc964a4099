"""Writers that support atomic loads, idempotent reruns and quarantining of invalid rows."""
