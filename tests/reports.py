"""Helpers for building small weekly report files. All employees and ratings are synthetic test data."""

import csv
import io

BANNER = "Weekly headcount\nEffective as of,2024-01-27\n\nSite,1\nStaff detail\n"
RECORD = {
    "Employee ID": "1",
    "Worker": "Private, Name",
    "Report Effective Date": "2024-01-27",
    "CCH - Level 03": "Distribution Center",
    "Active Status": "Yes",
    "Store Support Colleague?": "NA",
    "Hire Date": "2020-01-01",
    "Work Shift": "Day (Canada)",
    "Gender": "",
    "Cost Center - ID": "CC1",
    "Time Type": "Full time",
    "On Leave?": "",
    "Pay-Rate Type": "Hourly",
    "Job Category": "Warehouse",
    "Employee Type": "Regular",
    "Job Profile": 'Picker,\n"nights"',
    "Location": " Yard ",
    "Top Talent?": "Private",
    "Hot Skill?": "Private",
    "Performance Rating": "Private",
    "Potential Rating": "Private",
    "Retention Risk": "Private",
}


def report(*employees, date="2024-01-27", header=tuple(RECORD), banner=BANNER, **cells):
    """Build a CSV report with one record per employee ID; ``cells`` overrides values by column header."""
    buffer = io.StringIO(newline="")
    writer = csv.writer(buffer)
    writer.writerow(header)
    for employee_id in employees:
        record = (
            RECORD | {"Employee ID": employee_id, "Report Effective Date": date} | cells
        )
        writer.writerow(record.get(column, "x") for column in header)
    return (banner + buffer.getvalue()).encode()


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)


def list_relative_paths(folder):
    return sorted(
        str(path.relative_to(folder)) for path in folder.rglob("*") if path.is_file()
    )


class Stop(Exception):
    """Raised to simulate the job being killed."""


def inject_crash_once(monkeypatch, module, function_name, after):
    """Patch a function to raise ``Stop`` on its next call, running the original first if ``after`` is true."""
    original_fn = getattr(module, function_name)

    def crash_once(*args, **kwargs):
        monkeypatch.setattr(module, function_name, original_fn)
        if after:
            original_fn(*args, **kwargs)
        raise Stop("stopped for the test")

    monkeypatch.setattr(module, function_name, crash_once)
