{{deduped_scans}}
