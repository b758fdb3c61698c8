"""The loan book's views, reports, dashboards and report pages."""
