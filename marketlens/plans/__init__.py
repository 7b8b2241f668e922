"""Jobs that store tables: typed and reporting layers, refresh, snapshots and archives."""
