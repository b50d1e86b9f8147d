{{latest_waybills}}
