"""Jobs: incremental and staged stars, serving tables, audits and analytics."""
