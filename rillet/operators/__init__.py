"""DataFrame-to-DataFrame operators: keyed scans, windows, lateness,
routing, de-duplication and changelogs."""
