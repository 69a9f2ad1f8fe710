'^' || {{_white_space}} || '+|' || {{_white_space}} || '+$'
