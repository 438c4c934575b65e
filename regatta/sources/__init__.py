"""Sources: table readers, manifest readers, the tree scanner and the ingest of raw file scans."""
