"""Typed readers, the full-refresh star loader, merges and exports."""
