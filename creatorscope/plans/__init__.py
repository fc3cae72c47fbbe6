"""The discovery stages as composable plans, and runnable jobs over a folder."""
