"""Payment behavior, late-payment risk and preventive reminders as Spark jobs."""
