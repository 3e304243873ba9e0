"""Container summaries: events aggregated by container, task, pod label and activity burst."""
