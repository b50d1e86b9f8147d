{{typed_scans}}
