"""DataFrame -> DataFrame operators: conforming, order fact, snapshots, reports, quality."""
