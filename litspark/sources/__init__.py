"""Sources and sinks: declared-schema table readers, payload parsers, provider specs,
the harvester and the snapshot table store."""
