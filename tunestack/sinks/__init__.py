"""Writers: flat CSV export, clustered tables, namespace reset, atomic switch-over."""
