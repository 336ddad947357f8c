"""Write-audit-publish sinks: stage a version, validate it, then publish it and back up the replaced data."""
