-- A readable time; the first group leaves out the zone.
'^(\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d)?)(Z|[+-]\d\d:\d\d)?$'
