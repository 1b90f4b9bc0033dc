"""Where rows come from and go to: the topic, warehouse tables, snapshots and scratch space."""
