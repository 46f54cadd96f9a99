SELECT * EXCLUDE (in_calendar) FROM keyed_shipments WHERE in_calendar
