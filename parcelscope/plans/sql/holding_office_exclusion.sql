SELECT parcel_id, current_office,
       current_office IN ('TN1', 'TN2', 'TN3', 'TN6', 'PCNTT', 'PTKSP', 'DTHNI', 'DTHCM') AS excluded
FROM ({{backlog_detail}})
