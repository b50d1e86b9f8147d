{{typed_waybills}}
