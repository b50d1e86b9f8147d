SELECT parcel_id, current_office,
       suffix(parcel_id, '1P1') OR suffix(parcel_id, 'BP') OR suffix(parcel_id, 'DH')
       OR prefix(parcel_id, 'CH') OR prefix(parcel_id, 'XMG') AS excluded
FROM ({{backlog_detail}})
