FROM {{resume_point}}
