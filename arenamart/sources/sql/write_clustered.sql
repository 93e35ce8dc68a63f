${scan_events}
